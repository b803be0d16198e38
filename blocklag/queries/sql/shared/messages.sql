objects AS (
    SELECT DISTINCT
        seq,
        received_at,
        CASE WHEN json_valid(message) THEN CASE WHEN json_type(message) = 'OBJECT' THEN message END END AS body
    FROM live_feed
),
announcements AS (
    SELECT
        seq,
        received_at,
        body,
        body ->> 'type' AS type,
        if((body ->> 'type') = 'tx', body ->> 'txid', body ->> 'hash') AS id,
        body ->> 'kind' AS kind,
        CASE
            WHEN json_type(body, 'size') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(body ->> 'size', '-?\d+(\.\d+)?')
            THEN (body ->> 'size')::DOUBLE
        END AS size,
        CASE WHEN size IS NOT NULL THEN least(greatest(size, 100), 10000) END AS size_clamped,
        CASE WHEN size < 350 THEN 'small' WHEN size < 10000 THEN 'avg' WHEN size >= 10000 THEN 'large' END AS band,
        CASE
            WHEN regexp_full_match(body ->> 'time', '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(body ->> 'time' AS TIMESTAMPTZ)
        END AS sent_at
    FROM objects
    WHERE (body ->> 'type') IN ('tx', 'block')
)
