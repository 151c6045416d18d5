-- uses: valid_changes
SELECT * FROM valid_changes
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
