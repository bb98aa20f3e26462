SELECT * FROM checkout_conversion
