WITH v AS (SELECT price AS v FROM order_items WHERE price IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
c AS (
    SELECT CAST(CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((v.v - b.lo) / ((b.hi - b.lo) / 40.0)) + 1, 40) END AS INTEGER) AS bin,
           count(*) AS n
    FROM v CROSS JOIN b GROUP BY 1
),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 41))
SELECT bins.bin, b.lo + (bins.bin - 1) * ((b.hi - b.lo) / 40.0) AS bin_start, b.lo + bins.bin * ((b.hi - b.lo) / 40.0) AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM bins CROSS JOIN b LEFT JOIN c ON bins.bin = c.bin
