-- Each symbol's first record per source and day, and each source's days in order.
listed AS (
    SELECT *, fetched_at::DATE AS day
    FROM ({{ read_listings }})
    QUALIFY row_number() OVER (
        PARTITION BY index_id, fetched_at::DATE, symbol ORDER BY fetched_at, file_id, line_no) = 1
), days AS (
    SELECT index_id, day, lead(day) OVER in_time AS next_day, row_number() OVER in_time AS day_no
    FROM (SELECT DISTINCT index_id, day FROM listed)
    WINDOW in_time AS (PARTITION BY index_id ORDER BY day)
), snapshots AS (
    SELECT * FROM listed JOIN days USING (index_id, day)
)
