SELECT *, sin(radians(sun_azimuth_deg)) AS sun_azimuth_sin, cos(radians(sun_azimuth_deg)) AS sun_azimuth_cos
FROM solar_quarters
