-- Classic and digital items together.
SELECT 0 AS source, * FROM ${listed_items: items}
UNION ALL BY NAME
SELECT 1 AS source, * FROM ${listed_items: itemsdigital}
