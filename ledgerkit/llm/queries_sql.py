"""DuckDB equivalents of the corpus queries expressible in SQL. They compare all pairs, so use them on samples."""

ARCHIVED_PAGES_SQL = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest from pages
), referring as (
    select *, if(payload_bytes >= 100, nullif(min(page_id) over (partition by payload_digest), page_id), null) as first
    from payloads
)
select page_id, payload_bytes, payload_digest, if(first is null, 'response', 'revisit') as record_type,
    first as refers_to
from referring
"""

# Connected components: given bidirectional edges `links(a, b)`, map each node to the smallest id reachable from it.
_COMPONENTS_CTE = """
reached(id, other) as (
    select a, a from links
    union
    select links.b, reached.other from reached join links on links.a = reached.id where reached.other < links.b
), components as (select id, min(other) as component_id from reached group by id)
"""

DUPLICATE_DOCUMENTS_SQL = rf"""
with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), shingles as (
    select distinct doc_id,
        unnest([array_to_string(words[i : i + 4], ' ') for i in range(1, greatest(len(words) - 3, 2))]) as shingle
    from worded where len(words) > 0
), sizes as (select doc_id, count(*) as n from shingles group by doc_id),
overlap as (
    select x.doc_id as a, y.doc_id as b, count(*) as shared from shingles x join shingles y using (shingle) group by all
), links as (
    select a, b from overlap join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * shared >= 75 * (x.n + y.n - shared)
), {_COMPONENTS_CTE}
select doc_id, coalesce(n, 0) as n_shingles, coalesce(component_id, doc_id) as component_id,
    coalesce(component_id, doc_id) = doc_id as kept
from documents left join sizes using (doc_id) left join components on id = doc_id
"""

DUPLICATE_EMBEDDINGS_SQL = f"""
with recursive usable as (
    select vec_id, embedding::double[] as vector from embeddings
    where list_bool_and([coalesce(isfinite(x), false) for x in embedding]) and list_bool_or([x != 0 for x in embedding])
), links as (
    select x.vec_id as a, y.vec_id as b from usable x join usable y on x.vec_id != y.vec_id
    where case when len(x.vector) = len(y.vector) then list_cosine_similarity(x.vector, y.vector) >= 0.9 end
), {_COMPONENTS_CTE}
select vec_id, (select count(*) from links where a = vec_id) as n_links, coalesce(component_id, vec_id) as component_id,
    coalesce(component_id, vec_id) = vec_id as kept
from embeddings left join components on id = vec_id
"""
