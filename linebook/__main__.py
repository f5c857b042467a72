from linebook.cli import main

main()
