{{sighted_blocks}},
placed AS (
    SELECT b.hash, b.parent, b.seq, b.hash AS root, 0 AS height
    FROM sighted_blocks b ANTI JOIN sighted_blocks p ON b.parent = p.hash
    UNION ALL
    SELECT b.hash, b.parent, b.seq, p.root, p.height + 1 FROM sighted_blocks b JOIN placed p ON b.parent = p.hash
),
best AS (
    (SELECT hash, parent FROM placed QUALIFY row_number() OVER (PARTITION BY root ORDER BY height DESC, seq) = 1)
    UNION ALL
    SELECT b.hash, b.parent FROM sighted_blocks b JOIN best child ON child.parent = b.hash
),
placed_blocks AS (SELECT *, p.hash IN (SELECT hash FROM best) AS on_best_chain FROM placed p)
