-- uses: stored_orders
SELECT
    tag,
    count(DISTINCT row_id) AS documents,
    contains(tag, 'rever')::INT AS is_rever_tag,
    contains(tag, 'ownbrand')::INT AS is_ownbrand_tag,
    contains(tag, 'mirakl')::INT AS is_mirakl_tag,
    contains(tag, 'choose')::INT AS is_choose_tag,
    list_bool_or([
        tag GLOB ('*[a-z]' || word || '*') OR tag GLOB ('*' || word || '[a-z]*')
        FOR word IN ['rever', 'ownbrand', 'mirakl', 'choose']
    ]) AS inside_word
FROM (SELECT row_id, lower(trim(unnest(string_split(doc ->> 'tags', ',')), ' ')) AS tag FROM stored_orders)
WHERE tag <> ''
GROUP BY tag
