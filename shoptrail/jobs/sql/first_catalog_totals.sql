-- events: first_delivery
SELECT * FROM catalog_totals
