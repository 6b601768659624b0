-- uses: loaded_booking_payment_detailed
SELECT * FROM loaded_booking_payment_detailed
