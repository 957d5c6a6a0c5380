SELECT row_id, site_id, sun_azimuth_deg, sun_azimuth_sin, sun_azimuth_cos FROM $featured_rows
