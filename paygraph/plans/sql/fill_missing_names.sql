-- with: _payments
SELECT line_id,
       coalesce(nullif(from_firstname, ''), 'N/A') AS from_firstname,
       coalesce(nullif(from_lastname, ''), 'N/A') AS from_lastname,
       coalesce(nullif(from_username, ''), 'N/A') AS from_username,
       coalesce(nullif(to_firstname, ''), 'N/A') AS to_firstname,
       coalesce(nullif(to_lastname, ''), 'N/A') AS to_lastname,
       coalesce(nullif(to_username, ''), 'N/A') AS to_username
FROM strict
