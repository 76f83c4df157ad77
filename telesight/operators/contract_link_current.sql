-- Current account link per contract: the open link with the latest start, ties to the larger id.
SELECT contract, user_id, link_id, linked_at
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY contract ORDER BY linked_at DESC, link_id DESC) AS rn
    FROM contract_accounts WHERE unlinked_at IS NULL
)
WHERE rn = 1
