-- The revenue basket: every installment spread over its deal's channels and locations.
SELECT dues_id, main_id, user_id, duedate, s.channel_id, s.displaylocation_id,
       IF(netvalue = 0 AND isinf(share), NULL, netvalue::DOUBLE * coalesce(share, 1)) AS basket_value,
       main_id || coalesce(user_id::TEXT, 'nan') || s.channel_id || s.displaylocation_id
           || coalesce(duedate::TEXT, 'nan') AS basket_id
FROM stored_dues JOIN ${channel_share} s USING (main_id)
