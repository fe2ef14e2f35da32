SELECT vehicle_id, make, model, value::DOUBLE AS list_rate
FROM vehicle_rows LEFT JOIN amounts ON text = daily_rate
