-- Each line's category, repaired from the other lines of its product.
WITH lines AS (SELECT DISTINCT order_item_id, product_category FROM purchase_lines),
sold AS (
  SELECT l.order_item_id, product_category AS old, product_id,
         nullif(regexp_replace(trim(lower(product_category), e' \t\n\r'), '[\s_-]+', '_', 'g'), '') AS clean
  FROM lines l LEFT JOIN line_offers f ON f.order_item_id = l.order_item_id),
counted AS (SELECT product_id, clean, count(*) AS n FROM sold WHERE product_id IS NOT NULL AND clean IS NOT NULL GROUP BY ALL),
best AS (SELECT product_id, clean AS category FROM counted QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, clean) = 1),
mended AS (SELECT order_item_id, old, clean, coalesce(category, clean) AS new FROM sold LEFT JOIN best USING (product_id))
SELECT order_item_id, old AS old_category, new AS new_category,
       CASE WHEN new IS NULL THEN 'unknown' WHEN clean IS NULL THEN 'filled' WHEN new = old THEN 'same'
            WHEN new = clean THEN 'respelled' ELSE 'replaced' END AS change
FROM mended
