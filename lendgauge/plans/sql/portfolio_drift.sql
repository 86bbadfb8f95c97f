WITH halves AS (
    SELECT
        month(issue_date) >= 7 AS late,
        unnest([
            'origination_volume', 'funded_capital_usd', 'default_rate_pct', 'avg_interest_rate_pct',
            'avg_dti_pct', 'sixty_month_term_share_pct'
        ]) AS metric,
        unnest([
            count(*), sum(lent), 100 * avg(bad), 100 * avg(int_rate),
            100 * avg(dti), avg(if(term = '60 months', 100, 0))
        ]) AS amount
    FROM book
    GROUP BY late
),
shifts AS (
    SELECT
        metric, b.amount AS was, c.amount AS now, now - was AS shift,
        coalesce(100 * shift / nullif(was, 0), 0) AS relative_shift
    FROM halves b
    JOIN halves c USING (metric)
    WHERE c.late AND NOT b.late
),
grades AS (
    SELECT
        count(*) FILTER (month(issue_date) < 7) AS early, count(*) FILTER (month(issue_date) >= 7) AS late
    FROM book
    WHERE grade IS NOT NULL AND issue_date IS NOT NULL
    GROUP BY grade
),
raised AS (
    SELECT
        early / nullif(sum(early) OVER (), 0) + 0.0001 AS b0,
        late / nullif(sum(late) OVER (), 0) + 0.0001 AS c0
    FROM grades
),
mix AS (
    SELECT round(sum((c - b) * ln(c / b)), 4) AS psi
    FROM (SELECT b0 / sum(b0) OVER () AS b, c0 / sum(c0) OVER () AS c FROM raised)
)
SELECT
    metric,
    round(was, 2) AS baseline_value,
    round(now, 2) AS current_value,
    round(shift, 2) AS abs_change,
    round(relative_shift, 2) AS rel_change_pct,
    CASE
        WHEN metric = 'default_rate_pct' AND abs(shift) >= 3 THEN 'ALERT'
        WHEN metric = 'default_rate_pct' AND abs(shift) >= 1.5
            OR metric IN ('origination_volume', 'funded_capital_usd') AND abs(relative_shift) > 25
            OR metric = 'avg_interest_rate_pct' AND abs(shift) > 1
            OR metric = 'avg_dti_pct' AND abs(shift) > 1.5
            OR metric = 'sixty_month_term_share_pct' AND abs(shift) > 5 THEN 'WARNING'
        ELSE 'STABLE'
    END AS severity
FROM shifts
UNION ALL
SELECT
    'grade_distribution_psi', 0, psi, psi, 0,
    CASE WHEN psi >= 0.25 THEN 'ALERT' WHEN psi >= 0.1 THEN 'WARNING' ELSE 'STABLE' END
FROM mix
WHERE EXISTS (SELECT 1 FROM shifts)
