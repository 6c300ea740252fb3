-- The raw flights with their date.
SELECT *, make_date(year, month, day) AS flight_date FROM flights
