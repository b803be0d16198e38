SELECT lower(hex(output.pk_script)) AS script, count(*) AS occurrences, sum(count(*)) OVER ()::BIGINT AS total
FROM (SELECT unnest(outputs) AS output FROM tx_observations)
WHERE output.pk_script IS NOT NULL
GROUP BY script
QUALIFY 200 * occurrences >= total
