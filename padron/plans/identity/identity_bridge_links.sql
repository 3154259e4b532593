WITH RECURSIVE links AS (
    SELECT member_key, email_key, count(*) AS n_rows
    FROM era_rows
    WHERE era = 'new' AND member_key IS NOT NULL AND email_key IS NOT NULL
    GROUP BY ALL
),
-- All that the account still reaches once the link is gone.
detours(member_key, email_key, reached) AS (
    SELECT member_key, email_key, member_key FROM links
    UNION
    SELECT member_key, email_key, there
    FROM detours JOIN key_links ON era = 'new' AND here = reached
    WHERE (here, there) <> (member_key, email_key)
),
sides AS (
    SELECT member_key, email_key, count(*) FILTER (reached LIKE 'member:%') AS member_side
    FROM detours
    GROUP BY ALL
    HAVING NOT bool_or(reached = email_key)
),
accounts AS (
    SELECT tagged_key AS member_key, person_id, count(*) OVER (PARTITION BY person_id) AS n_accounts
    FROM key_owners
    WHERE era = 'new' AND tagged_key LIKE 'member:%'
)
SELECT substr(member_key, 8) AS member_id, substr(email_key, 7) AS email, person_id, n_rows,
    member_side, n_accounts - member_side AS email_side
FROM links JOIN sides USING (member_key, email_key) JOIN accounts USING (member_key)
WHERE member_side < n_accounts
