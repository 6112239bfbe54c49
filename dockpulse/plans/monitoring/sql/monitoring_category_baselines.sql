-- uses: baseline_members
SELECT
    baseline_month,
    feature,
    flag_value,
    count(*) AS n,
    (sum(count(*)) OVER (PARTITION BY baseline_month, feature))::BIGINT AS n_samples,
    count(*) OVER (PARTITION BY baseline_month, feature) AS n_unique,
    n / n_samples AS proportion
FROM baseline_members UNPIVOT (flag_value FOR feature IN (COLUMNS('^is_')))
GROUP BY baseline_month, feature, flag_value
