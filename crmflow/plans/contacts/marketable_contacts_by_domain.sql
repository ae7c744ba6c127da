SELECT account_id, regexp_extract(address, '@([^@]+)', 1) AS domain,
       count(*) AS contact_count, count(DISTINCT address) AS addresses,
       count(*) FILTER (status = 'true') AS marketable,
       count(*) FILTER (status = 'false') AS not_marketable,
       contact_count - marketable - not_marketable AS undecided
FROM (
    SELECT *, lower(trim(properties['hs_marketable_status'], ' ')) AS status FROM current_contacts
)
GROUP BY account_id, domain
