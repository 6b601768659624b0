SELECT DISTINCT ticket_number, prefix, telephone,
       nullif(nullif(digits[:14], ''), ' ') AS clean_telephone,
       ifnull(length(digits) > 14, false) AS truncated
FROM (
    SELECT *, replace(if(starts_with(telephone, prefix), telephone[length(prefix) + 1:], telephone),
                      '-', '') AS digits
    FROM booking_payment_detailed
)
