SELECT vehicle_id::VARCHAR AS vehicle_id, vehicle_type FROM vehicle_rows
