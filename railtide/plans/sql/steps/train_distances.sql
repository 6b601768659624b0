-- The distance rows that apply to each sold or planned train number.
SELECT n.train_number, d.*
FROM (
    SELECT lpad(train_number, 5, '0') AS train_number FROM train_list
    UNION SELECT lpad(train_number, 5, '0') FROM composition_full
) n
JOIN corridor_od_direction d
  ON n.train_number[2] = d.digit_corridor::VARCHAR
 AND contains(if(d.parity_digit % 2 = 0, '02468', '13579'), n.train_number[5])
