SELECT f.pull_id, count(*) AS fetches, count(*) - count(good.fetch_id) AS bad_fetches,
       count(*) FILTER (len(page.objects) > 0) AS pages_read,
       coalesce(sum(len(page.objects)), 0)::BIGINT AS records_read,
       coalesce(bool_or(page.pull_complete), false) AS complete,
       if(complete, NULL, coalesce(max(page.page_offset + page.page_limit), 0)) AS resume_offset
FROM feed_pages AS f
LEFT JOIN good_fetches AS good ON good.fetch_id = f.fetch_id
LEFT JOIN reached_pages AS page ON page.fetch_id = f.fetch_id
GROUP BY f.pull_id
