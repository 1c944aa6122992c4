WITH bins AS (
    SELECT source_label, digits,
           count(*) FILTER (topic = 'archive') AS history_count,
           count(*) FILTER (topic = 'input') AS current_count,
           (count(*) FILTER (topic = 'archive' AND length(amount::VARCHAR) = digits) + 1)
               / (history_count + 8) AS p,
           (count(*) FILTER (topic = 'input' AND length(amount::VARCHAR) = digits) + 1)
               / (current_count + 8) AS q
    FROM (
        SELECT topic, source_label, amount, unnest(range(1, 9)) AS digits
        FROM (FROM accepted_history UNION ALL BY NAME FROM accepted_input)
    )
    GROUP BY source_label, digits
)
SELECT source_label AS source, history_count, current_count, sum((q - p) * ln(q / p)) AS psi
FROM bins
GROUP BY ALL
