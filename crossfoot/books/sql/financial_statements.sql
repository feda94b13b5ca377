-- uses: dated_lines, settled_types
WITH booked AS (
    SELECT * FROM dated_lines
    WHERE transaction_id IS NOT NULL
    QUALIFY sum(coalesce(amount, 0)) OVER (PARTITION BY transaction_id) = 0 AND is_known
), to_date AS (
    SELECT m, amount, account_type, in_year AND month(day) = m AS in_month
    FROM range(1, 13) months(m)
    LEFT JOIN booked ON day <= last_day(make_date(2024, m, 1))
    LEFT JOIN settled_types USING (account_number)
)
SELECT
    m::INT AS month,
    coalesce(sum(-amount) FILTER (in_month AND account_type = 'income'), 0) AS income,
    coalesce(sum(amount) FILTER (in_month AND account_type = 'expense'), 0) AS expenses,
    income - expenses AS net_result,
    coalesce(sum(amount) FILTER (account_type = 'asset'), 0) AS assets,
    coalesce(sum(amount) FILTER (account_type IS NULL), 0) AS unclassified,
    coalesce(sum(-amount) FILTER (account_type = 'liability'), 0) AS liabilities,
    coalesce(sum(-amount) FILTER (account_type = 'equity'), 0) AS equity,
    coalesce(sum(-amount) FILTER (account_type IN ('income', 'expense')), 0) AS accumulated_result,
    assets + unclassified - liabilities - equity - accumulated_result AS difference
FROM to_date
GROUP BY m
