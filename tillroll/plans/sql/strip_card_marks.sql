SELECT card_number, regexp_replace(card_number, '^\?+', '') AS repaired FROM card_details
