from sessionmill.cli import main

main()
