-- The headings of the three reports, and the table columns that must have a value.
SELECT report, table_name, regexp_split_to_array(headings, ',\s+') AS headings,
       regexp_split_to_array(mandatory, ',\s+') AS mandatory
FROM (VALUES
    ('Train List', 'train_list',
     'Departure Date, Train Number, OD, Origin Station, Destination Station, Coach Number,
      Seat Number, Class, Booking Code, Ticket Number, Tariff, Status, Payment Mode,
      Media Type, Sales Channel, Base Price, VAT Base Price, Management Fee,
      VAT Management Fee, Payment Fee, VAT Payment Fee, Operation Amount, Penalty Tariff,
      Amount Not Refunded, Compensation Type, Compensation Reason, Compensation Status,
      Nationality, Gender, Name, Surname, Document, Prefix, Telephone, Profile, Special Needs,
      Validation Time, Group, Checked On Board, Last Operation Channel,
      Last Operation Equipment Code',
     'departure_date, train_number, od, origin_station, destination_station, class, booking_code,
      ticket_number, tariff, status, base_price, vat_base_price, management_fee,
      vat_management_fee, payment_fee, vat_payment_fee, operation_amount'),
    ('Booking Payment Detailed', 'booking_payment_detailed',
     'Booking Code, Ticket Number, Operation Date, Base Price, VAT Base Price, Management Fee,
      VAT Management Fee, Payment Fee, VAT Payment Fee, Operation Amount, Penalty Tariff,
      Compensation Type, Compensation Reason, Compensation Status, Card Number,
      Authorization Code, Order ID, Transaction ID, Status Payment Card, Card Brand,
      Bill Number, Bill Status, Train Number, Departure Date, Arrival Date, OD,
      Origin Station, Destination Station, Class, Tariff, Reserved Number of Seats, Status,
      Card Serial Number, Card User Name, Sales Station, Sales Channel, Sales Equipment Code,
      Payment Mode, Coach Number, Seat Number, Nationality, Name, Surname, Gender,
      Document Type, Document, Prefix, Telephone, Email, Profile, Validation Time,
      Checked On Board, Detail Type, Tipology, Last Operation Channel,
      Last Operation Equipment Code',
     'booking_code, ticket_number, operation_date_time, base_price, base_price_vat, management_fee,
      management_fee_vat, payment_fee, payment_fee_vat, operation_amount, penalty_tariff,
      train_number, departure_date_time, arrival_date_time, od, origin_station,
      destination_station, class, tariff, status, sales_channel, payment_mode'),
    ('Occupancy', 'occupancy_list_hist',
     'Date, OD, Origin Station, Destination Station, Train ID, Train Number, Class,
      Total Seats (Quota + Carer + PRM), Quota Configuration,
      Total Locks (Quota + Carer + PRM), For Sale, Reserved Usual Seats, Reserved PRM Seats,
      Reserved Carer Seats, Ticket Reserved (Usual + Carer + PRM),
      Reserved & Lock Usual Seats, Reserved & Lock PRM Seats, Reserved & Lock Carer Seats,
      Total Available, Validating, No Show, UnBooked, Passengers Inc. Infants,
      Checked On Board',
     'od_date, od, train_number, class, quota_configuration, ticket_reserved')
) AS reports (report, table_name, headings, mandatory)
