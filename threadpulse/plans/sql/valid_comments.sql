-- Typed comments: export rows whose eight numeric fields are plain signed
-- 64-bit integers and whose article, type and flag are present.
SELECT
  CAST(approveDate AS BIGINT) AS approve_date,
  articleID AS article_id,
  CAST(articleWordCount AS BIGINT) AS article_word_count,
  CAST(commentID AS BIGINT) AS comment_id,
  commentType AS comment_type,
  CAST(createDate AS BIGINT) AS create_date,
  CAST(depth AS BIGINT) AS depth,
  lower(editorsSelection) = 'true' AS editors_selection,
  CAST(inReplyTo AS BIGINT) AS in_reply_to,
  parentUserDisplayName AS parent_user_display_name,
  CAST(recommendations AS BIGINT) AS recommendations,
  sectionName AS section_name,
  userDisplayName AS user_display_name,
  CAST(userID AS BIGINT) AS user_id,
  userLocation AS user_location,
  make_timestamp(CAST(createDate AS BIGINT) * 1000000) AS ts
FROM comment_archive
WHERE regexp_full_match(approveDate, '[+-]?[0-9]+') AND TRY_CAST(approveDate AS BIGINT) IS NOT NULL
  AND regexp_full_match(articleWordCount, '[+-]?[0-9]+') AND TRY_CAST(articleWordCount AS BIGINT) IS NOT NULL
  AND regexp_full_match(commentID, '[+-]?[0-9]+') AND TRY_CAST(commentID AS BIGINT) IS NOT NULL
  AND regexp_full_match(createDate, '[+-]?[0-9]+') AND TRY_CAST(createDate AS BIGINT) IS NOT NULL
  AND regexp_full_match(depth, '[+-]?[0-9]+') AND TRY_CAST(depth AS BIGINT) IS NOT NULL
  AND regexp_full_match(inReplyTo, '[+-]?[0-9]+') AND TRY_CAST(inReplyTo AS BIGINT) IS NOT NULL
  AND regexp_full_match(recommendations, '[+-]?[0-9]+') AND TRY_CAST(recommendations AS BIGINT) IS NOT NULL
  AND regexp_full_match(userID, '[+-]?[0-9]+') AND TRY_CAST(userID AS BIGINT) IS NOT NULL
  AND articleID IS NOT NULL AND commentType IS NOT NULL AND editorsSelection IS NOT NULL
