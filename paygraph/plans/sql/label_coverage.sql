-- with: _payments _labels
SELECT count(*) FILTER (WHERE categories <> ['uncategorized'])::BIGINT AS labelled,
       count(*) FILTER (WHERE categories = ['uncategorized'])::BIGINT AS missed,
       CASE WHEN count(*) > 0
            THEN (count(*) FILTER (WHERE categories <> ['uncategorized']))::DOUBLE / count(*) END AS coverage
FROM categorized
