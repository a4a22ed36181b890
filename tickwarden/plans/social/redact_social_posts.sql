WITH rules AS (
    SELECT DISTINCT post_id, author,
           trim(regexp_replace(coalesce(text, ''), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS spaced,
           'https?://[^ ]+' AS url,
           '[A-Za-z0-9._+-]+@[A-Za-z0-9.-]+\.[A-Za-z]+' AS email,
           '@[A-Za-z0-9_]+' AS handle,
           '[0-9]{1,3}(\.[0-9]{1,3}){3}' AS ip,
           '\+[0-9][0-9-]{6,}' AS phone
    FROM social_posts
), steps AS (
    SELECT *,
           regexp_replace(spaced, url, '<url>', 'g') AS no_urls,
           regexp_replace(no_urls, email, '<email>', 'g') AS no_emails,
           regexp_replace(no_emails, handle, '<user>', 'g') AS no_handles,
           regexp_replace(no_handles, ip, '<ip>', 'g') AS no_ips,
           regexp_replace(no_ips, phone, '<phone>', 'g') AS clean_text
    FROM rules
)
SELECT post_id, sha256('salt-1:' || author) AS author_hash, clean_text,
       if(clean_text = '', 0, len(string_split(clean_text, ' '))) AS tokens_count,
       len(regexp_extract_all(spaced, url)) + len(regexp_extract_all(no_urls, email))
           + len(regexp_extract_all(no_emails, handle)) + len(regexp_extract_all(no_handles, ip))
           + len(regexp_extract_all(no_ips, phone)) AS redactions
FROM steps
