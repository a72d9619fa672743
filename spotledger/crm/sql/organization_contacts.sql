-- The e-mail addresses and phone numbers of clients and agencies, one per row.
WITH listed AS (
    SELECT 'email' AS kind, unnest(emails) AS contact, * FROM ${dated_feed: organization_feed}
    UNION ALL
    SELECT 'phone', unnest(phonenumbers), * FROM ${dated_feed: organization_feed}
), named AS (SELECT unnest(agencies) AS agency FROM deal_feed),
shared AS (
    SELECT 'email' AS kind, unnest(agency.emails) AS contact, agency.id AS id FROM named
    UNION ALL
    SELECT 'phone', unnest(agency.phonenumbers), agency.id FROM named
)
SELECT 'organization' AS source, kind, contact,
       first(id ORDER BY edited_at DESC NULLS LAST, record_id) AS organization_id
FROM listed WHERE id IS NOT NULL AND contact <> '' GROUP BY kind, contact
UNION
SELECT 'agency', kind, contact, id FROM shared WHERE id IS NOT NULL AND contact <> ''
