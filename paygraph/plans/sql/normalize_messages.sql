-- with: _payments _labels
SELECT line_id, message_norm FROM normalized_messages
