-- with: _payments _labels
SELECT week, category, count(*) FILTER (WHERE list_contains(categories, category))::BIGINT AS n,
       CASE WHEN sum(CASE WHEN categories <> ['uncategorized'] THEN len(categories) ELSE 0 END) > 0
            THEN (count(*) FILTER (WHERE list_contains(categories, category)))::DOUBLE
                 / sum(CASE WHEN categories <> ['uncategorized'] THEN len(categories) ELSE 0 END)
                 * (count(*) FILTER (WHERE categories <> ['uncategorized'])) / count(*)
            ELSE 0 END AS share
FROM (SELECT strftime(created_time, '%G-W%V') AS week, categories FROM categorized WHERE created_time IS NOT NULL) p,
     (SELECT unnest(['food', 'drinks', 'transportation', 'bills']) AS category) c
GROUP BY week, category
