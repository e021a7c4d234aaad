SELECT post_no, day, title, body, extras, fetched_at FROM board_posts_v;
