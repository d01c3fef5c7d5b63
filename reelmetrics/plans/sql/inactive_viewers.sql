-- Viewer ids that no ratings row uses.
SELECT DISTINCT user_id FROM viewers
WHERE user_id NOT IN (SELECT user_id FROM ratings WHERE user_id IS NOT NULL)
