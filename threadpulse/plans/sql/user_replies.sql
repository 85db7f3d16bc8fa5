SELECT * FROM comments WHERE comment_type = 'userReply'
