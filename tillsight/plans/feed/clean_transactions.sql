-- Typed, validated feed rows; exact repeats kept once.
WITH trimmed AS (
  SELECT message_id, received_at,
         nullif(regexp_replace(event_time, '^\s+|\s+$', '', 'g'), '') AS event_time, nullif(regexp_replace(order_ref, '^\s+|\s+$', '', 'g'), '') AS order_ref, nullif(regexp_replace(line_ref, '^\s+|\s+$', '', 'g'), '') AS line_ref,
         nullif(regexp_replace(action, '^\s+|\s+$', '', 'g'), '') AS action, nullif(regexp_replace(customer_ref, '^\s+|\s+$', '', 'g'), '') AS customer_ref, nullif(regexp_replace(store_ref, '^\s+|\s+$', '', 'g'), '') AS store_ref,
         nullif(regexp_replace(product_ref, '^\s+|\s+$', '', 'g'), '') AS product_ref, nullif(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '') AS qty, nullif(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '') AS unit_price,
         nullif(regexp_replace(channel, '^\s+|\s+$', '', 'g'), '') AS channel, nullif(regexp_replace(payment, '^\s+|\s+$', '', 'g'), '') AS payment, nullif(regexp_replace(note, '^\s+|\s+$', '', 'g'), '') AS note
  FROM pos_feed
),
typed AS (
  SELECT message_id, received_at,
         CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                OR regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?')
              THEN timezone('UTC', TRY_CAST(replace(rtrim(event_time, 'Z'), 'T', ' ') AS TIMESTAMP)) END AS event_time,
         CASE WHEN regexp_full_match(order_ref, '[+-]?[0-9]+') THEN TRY_CAST(order_ref AS BIGINT) END AS order_id,
         CASE WHEN regexp_full_match(line_ref, '[+-]?[0-9]+') THEN TRY_CAST(line_ref AS INTEGER) END AS line_no,
         CASE lower(action) WHEN 'add' THEN 'add' WHEN 'void' THEN 'void' END AS action,
         CASE WHEN regexp_full_match(customer_ref, '[+-]?[0-9]+') THEN TRY_CAST(customer_ref AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(store_ref, '[+-]?[0-9]+') THEN TRY_CAST(store_ref AS BIGINT) END AS store_id,
         CASE WHEN regexp_full_match(product_ref, '[+-]?[0-9]+') THEN TRY_CAST(product_ref AS BIGINT) END AS product_id,
         CASE WHEN regexp_full_match(qty, '[+-]?[0-9]+') THEN TRY_CAST(qty AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+([.,][0-9]{1,2})?')
              THEN TRY_CAST(replace(unit_price, ',', '.') AS DECIMAL(12, 2)) END AS unit_price,
         CASE lower(channel) WHEN 'online' THEN 'Online' WHEN 'store' THEN 'Store' WHEN 'market' THEN 'Market' END AS channel,
         payment, note
  FROM trimmed
),
reasoned AS (
  SELECT *, CASE WHEN order_id IS NULL THEN 'order_id' WHEN line_no IS NULL THEN 'line_no'
                 WHEN action IS NULL THEN 'action' WHEN product_id IS NULL THEN 'product_id'
                 WHEN quantity IS NULL THEN 'quantity' WHEN unit_price IS NULL THEN 'unit_price'
                 WHEN event_time IS NULL THEN 'event_time' END AS reason
  FROM typed
),
valid AS (SELECT * EXCLUDE (reason) FROM reasoned WHERE reason IS NULL)
SELECT DISTINCT * FROM valid
