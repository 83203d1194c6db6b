"""The star schema: dimensions, fact table, key audits and slowly changing dimensions."""
