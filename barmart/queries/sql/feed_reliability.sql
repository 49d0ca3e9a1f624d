SELECT ticker, count(*) AS calls, count(*) - count(bar_count) AS failed_calls,
       count(*) FILTER (last_good_at IS NULL OR fetched_at > last_good_at) AS unrecovered_calls,
       last_good_at
FROM (
    SELECT upper(ticker) AS ticker, fetched_at, bar_count,
           max(if(bar_count IS NULL, NULL, fetched_at)) OVER (PARTITION BY upper(ticker))
               AS last_good_at
    FROM feed_responses LEFT JOIN good_answers USING (response_id))
GROUP BY ticker, last_good_at
