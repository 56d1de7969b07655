psi_base AS (
    SELECT job, feature, value FROM vals WHERE side = 'baseline' AND value IS NOT NULL
),
psi_ranked AS (
    SELECT job, feature, value,
           row_number() OVER (PARTITION BY job, feature ORDER BY value) AS rn,
           count(*) OVER (PARTITION BY job, feature) AS n
    FROM psi_base
),
psi_edges AS (
    SELECT DISTINCT r.job, r.feature, r.value AS edge
    FROM psi_ranked r JOIN range(1, 10) t(i) ON r.rn = (t.i * r.n + 9) // 10
),
psi_binned AS (
    SELECT v.job, v.feature, v.side,
           CASE WHEN v.value IS NULL THEN -1
                ELSE (SELECT count(*) FROM psi_edges e
                      WHERE e.job = v.job AND e.feature = v.feature AND e.edge < v.value) END AS bin
    FROM vals v
),
psi_counts AS (SELECT job, feature, side, bin, count(*) AS k FROM psi_binned GROUP BY ALL),
psi_shares AS (
    SELECT job, feature, side, bin, k::DOUBLE / sum(k) OVER (PARTITION BY job, feature, side) AS share
    FROM psi_counts
),
psi_cur AS (SELECT DISTINCT job, feature, side FROM psi_shares WHERE side <> 'baseline'),
psi_bins AS (
    SELECT DISTINCT c.job, c.feature, c.side, s.bin
    FROM psi_cur c JOIN psi_shares s
      ON s.job = c.job AND s.feature = c.feature AND (s.side = 'baseline' OR s.side = c.side)
),
psi_terms AS (
    SELECT b.job, b.feature, b.side,
           greatest(coalesce(bs.share, 0.0), 0.0001) AS bb,
           greatest(coalesce(cs.share, 0.0), 0.0001) AS cc
    FROM psi_bins b
    LEFT JOIN psi_shares bs ON bs.job = b.job AND bs.feature = b.feature AND bs.bin = b.bin AND bs.side = 'baseline'
    LEFT JOIN psi_shares cs ON cs.job = b.job AND cs.feature = b.feature AND cs.bin = b.bin AND cs.side = b.side
),
psi_rows AS (
    SELECT job, feature, side, sum((cc - bb) * ln(cc / bb)) AS psi FROM psi_terms GROUP BY ALL
),
