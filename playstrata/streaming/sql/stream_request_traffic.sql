SELECT
    coalesce(sent_at, received_at)::DATE AS request_date,
    hour(coalesce(sent_at, received_at))::INT AS request_hour,
    coalesce(persona_id, -1) AS outcome,
    count(*) AS requests,
    count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late_requests
FROM checked_requests LEFT JOIN request_current ON id = request_id
GROUP BY ALL
