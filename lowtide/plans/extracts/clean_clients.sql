SELECT client_id, district_id
FROM bank_client
