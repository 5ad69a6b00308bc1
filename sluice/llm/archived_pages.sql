WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages)
SELECT page_id,
       strlen(html) AS payload_bytes,
       CASE WHEN page_id = max(page_id) OVER same THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN page_id <> max(page_id) OVER same THEN max(page_id) OVER same END AS refers_to
FROM payloads
WINDOW same AS (PARTITION BY html)
