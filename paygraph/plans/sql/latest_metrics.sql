SELECT metric, category, arg_max(value, [batch_id, epoch_us(written_at), record_id]) AS value,
       max(batch_id) AS batch_id
FROM metric_history WHERE value IS NOT NULL GROUP BY metric, category
