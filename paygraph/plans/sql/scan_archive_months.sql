SELECT line_id, archive_month, value FROM payment_archive WHERE archive_month IN ('2016_06', '2016_07')
