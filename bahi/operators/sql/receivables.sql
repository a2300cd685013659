-- Pending bills at full total.
SELECT id, date, customer_name, total_amount AS amount FROM bills WHERE lower(payment_status) = 'pending'
