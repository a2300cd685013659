-- Rejected document rows with every reason, sorted.
WITH r AS (
  SELECT 'bill' AS kind, id, [
    CASE WHEN basic_amount IS NULL THEN 'missing_basic_amount' END,
    CASE WHEN date IS NULL THEN 'missing_date' END,
    CASE WHEN quantity < 1 THEN 'quantity_below_1' END,
    CASE WHEN basic_amount < 0 THEN 'negative_amount' END,
    CASE WHEN gst_percentage < 0 OR gst_percentage > 100 THEN 'rate_out_of_range' END,
    CASE WHEN payment_status IS NOT NULL AND payment_status NOT IN ('Pending', 'Partially Paid', 'Paid') THEN 'bad_payment_status' END
  ] AS checks FROM bills
  UNION ALL SELECT 'non_billed_sale', id, [
    CASE WHEN customer_name IS NULL OR regexp_matches(customer_name, '^\s*$') THEN 'missing_customer_name' END,
    CASE WHEN amount IS NULL THEN 'missing_amount' END,
    CASE WHEN date IS NULL THEN 'missing_date' END,
    CASE WHEN quantity < 1 THEN 'quantity_below_1' END,
    CASE WHEN amount < 0 THEN 'negative_amount' END,
    CASE WHEN payment_status IS NOT NULL AND payment_status NOT IN ('Pending', 'Partially Paid', 'Paid') THEN 'bad_payment_status' END
  ] FROM non_billed_sales
  UNION ALL SELECT 'billed_purchase', id, [
    CASE WHEN vendor_name IS NULL OR regexp_matches(vendor_name, '^\s*$') THEN 'missing_vendor_name' END,
    CASE WHEN amount IS NULL THEN 'missing_amount' END,
    CASE WHEN date IS NULL THEN 'missing_date' END,
    CASE WHEN quantity < 1 THEN 'quantity_below_1' END,
    CASE WHEN amount < 0 THEN 'negative_amount' END,
    CASE WHEN gst_percentage < 0 OR gst_percentage > 100 THEN 'rate_out_of_range' END,
    CASE WHEN payment_status IS NOT NULL AND payment_status NOT IN ('Pending', 'Partially Paid', 'Paid') THEN 'bad_payment_status' END
  ] FROM billed_purchases
  UNION ALL SELECT 'purchase', id, [
    CASE WHEN vendor_name IS NULL OR regexp_matches(vendor_name, '^\s*$') THEN 'missing_vendor_name' END,
    CASE WHEN amount IS NULL THEN 'missing_amount' END,
    CASE WHEN date IS NULL THEN 'missing_date' END,
    CASE WHEN item_details IS NULL OR regexp_matches(item_details, '^\s*$') THEN 'missing_item_details' END,
    CASE WHEN quantity < 1 THEN 'quantity_below_1' END,
    CASE WHEN amount < 0 THEN 'negative_amount' END,
    CASE WHEN payment_status IS NOT NULL AND payment_status NOT IN ('Pending', 'Partially Paid', 'Paid') THEN 'bad_payment_status' END
  ] FROM purchases
)
SELECT kind, id, list_sort(list_distinct(list_filter(checks, lambda x: x IS NOT NULL))) AS reasons
FROM r WHERE len(list_filter(checks, lambda x: x IS NOT NULL)) > 0
