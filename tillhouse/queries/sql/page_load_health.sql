SELECT dt, if(event_name = 'loading', 'product_list', 'product_page') AS page, network,
  count(*) AS load_count,
  count(*) FILTER (action = '3') AS failed_count,
  failed_count / load_count AS failure_rate,
  avg(seconds) FILTER (action = '2' AND seconds >= 0) AS mean_loading_time
FROM (
  SELECT *, kv ->> 'action' AS action,
    try_cast(regexp_extract(kv ->> 'loading_time', '^-?[0-9]{1,18}$') AS BIGINT) AS seconds
  FROM events
)
WHERE event_name IN ('loading', 'newsdetail') AND action IN ('2', '3')
GROUP BY dt, page, network
