"""Customer value: RFM (recency, frequency, monetary), segmentation and marketing strategies."""
