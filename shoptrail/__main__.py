from shoptrail.cli import main

main()
