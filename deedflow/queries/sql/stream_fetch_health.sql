SELECT make_timestamp((epoch_us(fetched_at) // 900000000 - quarters_back) * 900000000) AS window_start,
       count(*) AS replies, count(*) FILTER (status = 200) AS succeeded,
       count(*) FILTER (status IN (402, 501)) AS throttled, count(*) FILTER (status = 403) AS refused,
       count(*) FILTER (status IS NULL OR status NOT IN (200, 402, 403, 501)) AS failed,
       4 * throttled > replies AS alert
FROM (SELECT fetched_at, status, unnest([0, 1, 2, 3]) AS quarters_back FROM responses)
GROUP BY window_start
