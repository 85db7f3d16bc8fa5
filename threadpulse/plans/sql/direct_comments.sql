SELECT * FROM comments WHERE comment_type = 'comment'
