-- Unlike lower(), this leaves letters beyond ASCII as they are.
translate($1, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
