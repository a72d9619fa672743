-- The newest delivery of each item.
WITH geotargets AS (SELECT * FROM lookups WHERE kind = 'geotarget'),
trusted AS (
    SELECT * FROM geotargets
    WHERE NOT EXISTS (SELECT 1 FROM geotargets GROUP BY initials HAVING count(*) > 1)
)
SELECT id AS item_id, proposal_id, main_id, product.id AS product_id,
       ${current_channel: channel.id} AS channel_id,
       IF(source = 0, displaylocation.id, trusted.displaylocation_id) AS displaylocation_id,
       i.program.id AS program_id, i.format.id AS format_id,
       netvalue, grossvalue, negotiatedvalue, tablevalue, unitaryvalue, discountpercentage, quantity,
       isgroupingproduct, iswithoutdelivery, groupidentifier,
       ${utc_time: i.startdate} AS startdate, ${utc_time: i.enddate} AS enddate,
       quantitytotal, durationseconds, productioncostvalue, isproductioncosttodefine,
       isreapplication, nullif(distributiontype, '') AS distributiontype,
       nettablevalue, totaltablevalue, issponsorship, issendtoadmanager,
       nullif(website.name, '') AS website_name, nullif(website.initials, '') AS website_initials,
       nullif(device.name, '') AS device_name, nullif(page.name, '') AS page_name,
       nullif(visibility.name, '') AS visibility_name,
       nullif(costmethod.name, '') AS costmethod_name,
       nullif(costmethod.externalcode, '') AS costmethod_externalcode,
       nullif(costmethod.calculationstrategy, '') AS costmethod_calculationstrategy,
       producttouse.id AS producttouse_id, nullif(producttouse.name, '') AS producttouse_name
FROM ${delivered_items} i
LEFT JOIN trusted ON trusted.initials IS NOT DISTINCT FROM geotarget.initials
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY edited_at DESC NULLS LAST, record_id, source, place) = 1
