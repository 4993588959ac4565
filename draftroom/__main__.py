from draftroom.cli import main

main()
