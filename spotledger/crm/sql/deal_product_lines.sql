-- All products of each delivered deal, of which the deals table keeps only the first.
SELECT d.id AS main_id, coalesce(line_no, 0) AS line_no, product.id AS product_id,
       nullif(product.name, '') AS product_name, product.dealproductquantity AS quantity,
       product.dealproducttotalvalue AS total_value
FROM ${newest_deal_records} d
LEFT JOIN (SELECT record_id, unnest(products) AS product, generate_subscripts(products, 1) AS line_no
           FROM deal_feed) USING (record_id)
