SELECT trade_id, order_value, expected_order_value FROM (
  SELECT trade_id, order_value,
         CAST(greatest(CAST(10000 AS DECIMAL(29,4)),
                       CAST(coalesce(price, 0) * coalesce(quantity, 0) AS DECIMAL(29,4))) AS DECIMAL(29,4)) AS expected_order_value
  FROM trades_current
) WHERE order_value IS NULL OR order_value <> expected_order_value
