SELECT * FROM {mart_payment_trends}
