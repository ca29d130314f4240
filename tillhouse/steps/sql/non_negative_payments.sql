SELECT * FROM converted_order_payments WHERE least(payment_installments, payment_value, 0) = 0
