-- The history with each changed row id replaced by its latest change.
WITH winners AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
    SELECT * FROM order_history ANTI JOIN winners USING (row_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at, change_type) FROM winners WHERE change_type <> 'delete'
)
SELECT * FROM merged
