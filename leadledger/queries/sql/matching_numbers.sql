SELECT *, 'phone' AS field, contact_phone AS contact_number FROM $pairs_in_detail WHERE contact_phone_match
UNION ALL
SELECT *, 'mobile', contact_mobile FROM $pairs_in_detail WHERE contact_mobile_match
