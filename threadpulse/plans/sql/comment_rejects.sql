-- Export rows that fail validation, labelled with the first failing field.
WITH r AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(regexp_full_match(approveDate, '[+-]?[0-9]+') AND TRY_CAST(approveDate AS BIGINT) IS NOT NULL, false) THEN 'approveDate'
      WHEN articleID IS NULL THEN 'articleID'
      WHEN NOT coalesce(regexp_full_match(articleWordCount, '[+-]?[0-9]+') AND TRY_CAST(articleWordCount AS BIGINT) IS NOT NULL, false) THEN 'articleWordCount'
      WHEN NOT coalesce(regexp_full_match(commentID, '[+-]?[0-9]+') AND TRY_CAST(commentID AS BIGINT) IS NOT NULL, false) THEN 'commentID'
      WHEN commentType IS NULL THEN 'commentType'
      WHEN NOT coalesce(regexp_full_match(createDate, '[+-]?[0-9]+') AND TRY_CAST(createDate AS BIGINT) IS NOT NULL, false) THEN 'createDate'
      WHEN NOT coalesce(regexp_full_match(depth, '[+-]?[0-9]+') AND TRY_CAST(depth AS BIGINT) IS NOT NULL, false) THEN 'depth'
      WHEN editorsSelection IS NULL THEN 'editorsSelection'
      WHEN NOT coalesce(regexp_full_match(inReplyTo, '[+-]?[0-9]+') AND TRY_CAST(inReplyTo AS BIGINT) IS NOT NULL, false) THEN 'inReplyTo'
      WHEN NOT coalesce(regexp_full_match(recommendations, '[+-]?[0-9]+') AND TRY_CAST(recommendations AS BIGINT) IS NOT NULL, false) THEN 'recommendations'
      WHEN NOT coalesce(regexp_full_match(userID, '[+-]?[0-9]+') AND TRY_CAST(userID AS BIGINT) IS NOT NULL, false) THEN 'userID'
    END AS reason
  FROM comment_archive)
SELECT approveDate, articleID, articleWordCount, commentID, commentType, createDate, depth,
       editorsSelection, inReplyTo, parentUserDisplayName, recommendations, sectionName,
       userDisplayName, userID, userLocation, reason
FROM r WHERE reason IS NOT NULL
