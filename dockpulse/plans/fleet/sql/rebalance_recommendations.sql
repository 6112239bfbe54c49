-- uses: latest_forecast, latest_status
WITH known AS (
    SELECT
        stations.*,
        coalesce(num_bikes_available, 0) AS bikes,
        round(greatest(pickups, 0))::INT AS demand
    FROM stations JOIN latest_status USING (station_id) JOIN latest_forecast USING (station_id)
    WHERE step = 1
),
options AS (
    SELECT
        needy.station_id,
        needy.bikes,
        needy.demand,
        donor.station_id AS donor_id,
        donor.bikes AS donor_bikes,
        2 * 3958.8 * asin(sqrt(
            sin(radians(donor.lat - needy.lat) / 2) ** 2
            + cos(radians(needy.lat)) * cos(radians(donor.lat))
            * sin(radians(donor.lon - needy.lon) / 2) ** 2
        )) AS distance_miles,
        least(
            coalesce(nullif(needy.capacity, 0), 20) - needy.bikes,
            ceil(1.5 * needy.demand),
            donor.bikes - donor.demand - 2,
            10
        )::INT AS bikes_to_move,
        needy.demand - needy.bikes AS priority
    FROM known AS needy, known AS donor
    WHERE needy.bikes <= 5 AND needy.demand > needy.bikes AND donor.bikes - donor.demand >= 3
)
SELECT *
FROM options
WHERE distance_miles <= 1.5
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_miles, donor_id) = 1
