-- Some dues as one row per cell, with the value as text.
SELECT dues_id,
       unnest(['main_id', 'value', 'netvalue', 'user_id', 'company_id', 'channel_id',
               'displaylocation_id', 'duedate', 'paymentdate', 'registerdate', 'lastupdatedate'])
           AS column_name,
       unnest([main_id::TEXT, value::TEXT, netvalue::TEXT, user_id::TEXT, company_id::TEXT,
               channel_id::TEXT, displaylocation_id::TEXT, duedate::TEXT, paymentdate::TEXT,
               strftime(registerdate, '%Y-%m-%d %H:%M:%S.%f'),
               strftime(lastupdatedate, '%Y-%m-%d %H:%M:%S.%f')]) AS text
FROM $1
