SELECT feed, time_bucket(INTERVAL 10 MINUTES, fetched_at) - to_minutes(back) AS window_start, count(*) AS pages,
       count(DISTINCT branch_code) AS branch_count, count(*) FILTER (elements IS NULL) AS failed,
       coalesce(sum(length(body)), 0)::BIGINT AS body_chars, failed * 10 > count(*) AS alert
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM ${parsed_pages})
GROUP BY feed, window_start
